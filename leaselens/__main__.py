"""Entry point for ``python -m leaselens`` and for spark-submit."""

from leaselens.cli import main

if __name__ == "__main__":
    main()
