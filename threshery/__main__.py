"""CLI entry point for ``python -m threshery`` and ``spark-submit threshery/__main__.py``."""

from threshery.cli import main

if __name__ == "__main__":
    main()
