"""Entry point for ``python -m auscult`` and ``spark-submit``."""

from auscult.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
