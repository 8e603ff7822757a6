"""Tests for the report command-line interface."""

from millrace.llm import queries
from millrace.llm.__main__ import build_parser


def test_parser_selects_report_by_name():
    args = build_parser().parse_args(["near-duplicate-groups", "tables", "out"])
    assert args.query is queries.near_duplicate_groups
    assert (args.data_dir, args.target) == ("tables", "out")
