"""CLI entry point for ``python -m chatyard`` and ``spark-submit chatyard/__main__.py``."""

from chatyard.cli import main

main()
