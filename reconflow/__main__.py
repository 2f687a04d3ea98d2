"""CLI entry point, e.g. ``python -m reconflow daily --help``."""

from reconflow.cli import main

main()
