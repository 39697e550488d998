"""Entry point for ``python -m wardstone`` and ``spark-submit``."""

from wardstone.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
