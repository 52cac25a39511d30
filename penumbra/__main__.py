"""Entry point for ``python -m penumbra`` and ``spark-submit``."""

from penumbra.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
