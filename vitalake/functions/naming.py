"""Column-name conventions."""

from __future__ import annotations

import re


def snake_case(name: str) -> str:
    """Lower snake case, splitting lower-to-upper transitions: NumCertificado -> num_certificado."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
