"""Entry point for ``python -m stemline`` and ``spark-submit``."""

from stemline.cli import main

if __name__ == "__main__":
    main()
