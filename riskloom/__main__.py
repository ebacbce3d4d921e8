"""Run a job from the command line: ``python -m riskloom JOB --input-dir FOLDER``."""

from riskloom.cli import main

raise SystemExit(main())
