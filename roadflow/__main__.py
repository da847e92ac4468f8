"""CLI entry point for `python -m roadflow` and `spark-submit`."""

from roadflow.cli import main

main()
