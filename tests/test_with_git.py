"""Integration tests that run git fast-import on the streams and compare with Git-staged trees."""

from __future__ import annotations

import os
import shutil
import subprocess
from pathlib import Path

import pytest

from stemline.functions.git import SIGNATURE_SQL
from stemline.history.commits import TEXT_COLUMNS, with_commit_metadata
from stemline.plans.contents import read_import_stream
from stemline.plans.migrate import migrate
from stemline.plans.replay import ReplayOptions, replay_requests
from stemline.queries.inputs import load_commits_and_sources, read_files
from stemline.sinks.store import Store
from stemline.sources.exports import read_lines
from stemline.sources.tables import SCHEMAS
from tests.support.awkward_data import write_tables
from tests.support.compare import collect_rows
from tests.support.example import make_archive_rows, make_code_line

pytestmark = pytest.mark.skipif(not shutil.which("git"), reason="needs git")


def run_git(cwd: Path, *args: str, data: bytes = b"") -> str:
    isolated_env = {"PATH": os.environ["PATH"], "GIT_CONFIG_NOSYSTEM": "1"}
    result = subprocess.run(
        ["git", *args], cwd=cwd, env=isolated_env, input=data, capture_output=True
    )
    assert result.returncode == 0, result.stderr
    return result.stdout.decode().strip()


def import_streams(store: Store, folder: Path) -> dict[str, Path]:
    repositories = {}
    for run, stream in collect_rows(store.read("stream_index").select("run", "stream")):
        run_git(folder, "init", "--bare", stream)
        run_git(
            folder / stream,
            "fast-import",
            data=b"".join(read_import_stream(store, run)),
        )
        repositories[run] = folder / stream
    return repositories


@pytest.fixture(scope="module")
def awkward_history(spark, awkward):
    commits, unpacked = load_commits_and_sources(
        spark, awkward.data_dir, *TEXT_COLUMNS, git_ids=True, contents_of=""
    )
    return with_commit_metadata(commits), unpacked


def test_signature_trimming_matches_git(spark):
    row = (" .<A>nn\nL.;'", "\\,a@b:", -5)
    authors_df = spark.createDataFrame(
        [row], "author_name string, author_email string, commit_unix long"
    )
    assert authors_df.selectExpr(SIGNATURE_SQL).first()[0] == "AnnL <a@b> -5 +0000"


@pytest.mark.parametrize("requested", [False, True])
def test_gitignore_filtering_matches_git(spark, store, tmp_path, requested):
    rules = [
        "# note",
        "*.o",
        "!keep.o",
        "/top.txt",
        "out/",
        "!out/kept",
        "doc/**/*.pdf",
        "log?",
    ]
    rules += [
        "[a-c]x[!0-9]",
        "[[:digit:]]z",
        "\\#hash",
        "space\\ ",
        "padded  ",
        "**/gen",
        "tmp/**",
    ]
    rules += ["!tmp/ok", "a+b", "open[", "crlf\r"]
    paths = (
        "a.o keep.o s/b.o s/c.o s/x.c s/t/x.c top.txt s/top.txt out/kept s/out".split()
    )
    paths += (
        "doc/a.pdf doc/x/y/b.pdf s/doc/c.pdf log1 log12 bxy bx1 7z #hash padded".split()
    )
    paths += ["s/gen/f", "tmp/a", "tmp/ok"]
    paths += ["space ", "space", "# note", "a+b", "aab", "open[", "crlf", 'q"\\r']
    full_tree = dict.fromkeys(paths, b"new\n")
    full_tree |= {
        ".gitignore": "\n".join(rules).encode(),
        "s/.gitignore": b"!c.o\n/x.c\n",
    }
    trees = {
        "P-A": {"a.o": b"tracked before any rule\n", "log1": b""},
        "P-B": full_tree,
        "P-D": {path: data for path, data in full_tree.items() if path != "a.o"},
        "P-E": full_tree,
    }
    lines = [
        make_code_line(
            n, "P", label, "SD CT", f"P-{chr(ord(label) - 1)}", str(40_000 + n)
        )
        for n, label in enumerate("ABCDE")
    ]
    data = write_tables(
        tmp_path / "data", code_export=lines, archive_files=make_archive_rows(trees)
    )
    options = ReplayOptions(apply_ignore_rules=True, git_streams=True)
    files = read_files(spark, data)
    migrate(
        store, read_lines(spark, data), None if requested else files, options=options
    )
    if requested:
        request = spark.createDataFrame([(7, "P-", None)], SCHEMAS["replay_requests"])
        replay_requests(store.folder, files, request, store, options)
    (imported_repo,) = import_streams(store, tmp_path).values()

    run_git(tmp_path, "init", "staged")
    snapshots = collect_rows(store.read("snapshots").select("commit_seq", "rel_path"))
    n_files = dict(collect_rows(store.read("commits").select("commit_seq", "n_files")))
    for seq, label in enumerate("ABCDE", 1):
        work_tree = tmp_path / label
        for path, content in trees.get(f"P-{label}", full_tree).items():
            (work_tree / path).parent.mkdir(parents=True, exist_ok=True)
            (work_tree / path).write_bytes(content)
        git_dir_arg = f"--git-dir={tmp_path}/staged/.git"
        run_git(work_tree, git_dir_arg, "add", "--all")
        files = run_git(work_tree, git_dir_arg, "ls-files", "-z").split("\0")[:-1]
        assert (
            sorted(path for commit_seq, path in snapshots if commit_seq == seq) == files
        )
        assert n_files[seq] == len(files)
        imported_tree = run_git(
            imported_repo, "rev-parse", f"refs/tags/P-{label}^{{tree}}"
        )
        assert imported_tree == run_git(work_tree, git_dir_arg, "write-tree")
