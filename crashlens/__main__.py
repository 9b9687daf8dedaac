"""``python -m crashlens config.yaml [--resume] [--concurrent N]``: the batch job."""

from crashlens.cli import main

main()
