"""Entry point for ``python -m docketry``; can also be passed to ``spark-submit``."""

from docketry.cli import main

raise SystemExit(main())
