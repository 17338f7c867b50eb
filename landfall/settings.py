"""Deployment settings for the delivery and lake locations."""

from __future__ import annotations

import configparser
from dataclasses import dataclass
from pathlib import Path

REPORTING_YEAR = 2016


@dataclass(frozen=True)
class Settings:
    """Job settings. Roots are Hadoop paths or URIs; credentials are configured on the cluster."""

    input_root: str
    output_root: str
    year: int = REPORTING_YEAR

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Read the ``[lake]`` section of an INI file."""
        parser = configparser.ConfigParser(interpolation=None)
        parser.read_string(Path(path).read_text(encoding="utf-8"), source=str(path))
        return cls(
            input_root=parser.get("lake", "input_root"),
            output_root=parser.get("lake", "output_root"),
            year=parser.getint("lake", "year", fallback=REPORTING_YEAR),
        )
