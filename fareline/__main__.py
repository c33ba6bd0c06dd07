"""``python -m fareline ...`` runs the command line (see ``fareline.cli``)."""

from fareline.cli import main

main()
