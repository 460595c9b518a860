"""Entry point for ``python -m inventally`` and for ``spark-submit``."""

from inventally.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
