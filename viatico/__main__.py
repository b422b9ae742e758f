import sys

from viatico.cli import main

sys.exit(main())
