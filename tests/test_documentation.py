"""Check that the documentation lists every CLI command and built-in query."""

from __future__ import annotations

import inspect
from pathlib import Path

from feverline.cli import COMMANDS
from feverline.plans.catalog import QUERIES

REPO_ROOT = Path(__file__).parent.parent


def test_readme_lists_every_command():
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []


def test_every_query_is_listed_with_its_summary():
    doc_lines = (
        (REPO_ROOT / "docs" / "queries.md").read_text(encoding="utf-8").splitlines()
    )
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    expected = [f"| `{name}` | {summary} |" for name, summary in summaries.items()]
    assert [line for line in doc_lines if line.startswith("| `")] == expected
