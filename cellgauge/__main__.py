"""Entry point for ``python -m cellgauge`` and ``spark-submit``."""

from cellgauge.cli import main

main()
