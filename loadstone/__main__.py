"""Entry point for ``python -m loadstone``. This file can also be passed to ``spark-submit``."""

from loadstone.cli import main

if __name__ == "__main__":
    main()
