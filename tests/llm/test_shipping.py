"""Test that task code runs on executors that do not have the library installed."""

import subprocess
import sys

from pyspark import cloudpickle

from footfall.llm import (
    golay,
    html_text,
    kneser_ney,
    maxent,
    mtree,
    quality,
    substrings,
    token_ids,
)


def test_task_code_unpickles_without_library_installed(tmp_path):
    task_callables = [
        golay.search_keys,
        kneser_ney.Scorer,
        maxent.Cells,
        mtree.MTree,
        token_ids.TokenEncoder,
        quality._compute_text_counts,
        substrings._remove_repeated_spans,
        html_text.render,
    ]
    script = (
        "import pickle, sys; sys.modules['footfall'] = None;"
        "print(pickle.load(sys.stdin.buffer)[-1]('<li>works'))"
    )
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_callables),
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout == b"* works\n", result.stderr
