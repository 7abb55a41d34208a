"""Entry point for ``python -m coursepulse`` and for ``spark-submit``."""

from coursepulse.cli import main

if __name__ == "__main__":
    main()
