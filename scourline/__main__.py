"""Entry point for ``python -m scourline`` and for spark-submit."""

from scourline.cli import main

if __name__ == "__main__":
    main()
