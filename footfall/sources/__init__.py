"""Raw event sources: Parquet tables, CSV exports, replays and a synthetic data generator."""
