"""Run one corpus job from the command line: ``python -m claimsift.llm JOB DATA_DIR [name=value ...]``."""

from claimsift.cli import main
from claimsift.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
