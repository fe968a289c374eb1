import sys

from candlelake.cli import main

sys.exit(main())
