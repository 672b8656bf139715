"""CLI entry point for `python -m ringplan` and spark-submit."""

from ringplan.cli import main

main()
