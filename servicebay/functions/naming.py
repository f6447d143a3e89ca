"""Names of published objects."""

from __future__ import annotations

import re


def clean_identifier(name: str) -> str:
    """Lower-case, every run of non-word characters to '_', no edge '_'."""
    return re.sub(r"\W+", "_", name.lower()).strip("_")


def tenant_prefix(prefix: str, tenant: str) -> str:
    """Effective table prefix: prefix + tenant + '_' unless already there."""
    tag = f"{tenant}_"
    return prefix if prefix.endswith(tag) else f"{prefix}{tag}"
