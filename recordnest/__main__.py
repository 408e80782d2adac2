"""Entry point for ``python -m recordnest`` and ``spark-submit``."""

from recordnest.cli import main

if __name__ == "__main__":
    main()
