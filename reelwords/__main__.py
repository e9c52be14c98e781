"""Entry point for ``python -m reelwords`` and for ``spark-submit``."""

from reelwords.cli import main

if __name__ == "__main__":
    main()
