"""The command line: required paths, refusal of existing output, exit status."""

import os
import subprocess
import sys

import pytest

from wordmill.cli import main


def test_missing_paths_fail(spark):
    with pytest.raises(SystemExit) as exc:
        main(["word-count", "--input", "x"], spark=spark)
    assert exc.value.code != 0


def test_run_refuse_and_replace(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as fh:
        fh.write("the cat the\n")
    out = f"{scratch}/out"
    assert main(["word-count", "--input", f"{scratch}/in", "--output", out], spark=spark) == 0
    assert main(["word-count", "--input", f"{scratch}/in", "--output", out], spark=spark) == 1
    assert main(["word-count", "--input", f"{scratch}/in", "--output", out, "--replace"], spark=spark) == 0
    assert main(["word-count", "--input", f"{scratch}/missing", "--output", f"{scratch}/o2"], spark=spark) == 1
    text = "".join(open(os.path.join(out, p)).read() for p in sorted(os.listdir(out)) if p.startswith("part-"))
    assert sorted(text.splitlines()) == ["cat\t1", "the\t2"]


def test_starts_as_a_script_and_keeps_its_input(scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as fh:
        fh.write("the cat the\n")
    script = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "wordmill", "cli.py")
    run = lambda *args: subprocess.run([sys.executable, script, "word-count", *args], cwd=scratch, capture_output=True).returncode
    assert run("--input", "in", "--output", "out") == 0
    assert run("--input", "in", "--output", "in", "--replace") == 1
    assert os.listdir(f"{scratch}/in") == ["a.txt"]


def test_paths_from_the_environment(spark, scratch, monkeypatch, capsys):
    for name, text in (("a", "one two"), ("b", "three")):
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/lines.txt", "w") as fh:
            fh.write(text)
    monkeypatch.setenv("input", f"{scratch}/a")
    with pytest.raises(SystemExit) as exc:
        main(["word-count"], spark=spark)
    assert exc.value.code != 0
    shown = capsys.readouterr().err
    assert "usage:" in shown and "missing path: output" in shown
    monkeypatch.setenv("output", f"{scratch}/out")
    assert main(["word-count"], spark=spark) == 0
    assert spark.read.text(f"{scratch}/out").count() == 2
    # Options win over variables.
    assert main(["word-count", "--input", f"{scratch}/b", "--output", f"{scratch}/out2"], spark=spark) == 0
    assert [r.value for r in spark.read.text(f"{scratch}/out2").collect()] == ["three\t1"]
