import sys

from tablewake.cli import main

sys.exit(main())
