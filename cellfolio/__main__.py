"""Entry point for ``python -m cellfolio`` and for ``spark-submit``."""

from cellfolio.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
