"""Entry point for ``python -m ratetide`` and ``spark-submit``."""

from ratetide.cli import main

if __name__ == "__main__":
    main()
