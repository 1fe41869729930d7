"""``python -m feedloom load ...``: the command line of :mod:`feedloom.cli`."""

from feedloom.cli import main

main()
