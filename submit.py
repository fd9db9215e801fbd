"""Entry point for ``spark-submit``. Accepts the same flags as ``python -m tableferry``."""

from tableferry.cli import main

if __name__ == "__main__":
    main()
