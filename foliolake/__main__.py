"""Entry point for ``python -m foliolake``. This file can also be passed to ``spark-submit``."""

from foliolake.cli import main

if __name__ == "__main__":
    main()
