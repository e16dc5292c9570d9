"""Entry point for ``python -m lodesift`` and ``spark-submit``."""

from lodesift.cli import main

if __name__ == "__main__":
    main()
