"""Read the secrets for a run from a JSON file provided by the scheduler.

    {
      "keys": {"token": "<base64>", "column": "<base64>", "file": "<base64>"},
      "databases": {"<secret name>": {"host": "...", "port": 1521, "user": "...", "password": "..."}},
      "openpgp": {"private_key": "<armored key>", "passphrase": "..."}
    }

All sections are optional. A database entry may specify a full JDBC ``url`` instead of host and port.
"""

import base64
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from millrace.functions.crypto import SecretKeys


@dataclass(frozen=True, repr=False)
class SecretsFile:
    """Parsed contents of a secrets file."""

    keys: SecretKeys = SecretKeys()
    databases: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    openpgp: Mapping[str, str] | None = None

    @classmethod
    def read(cls, path: str) -> "SecretsFile":
        """Read a secrets file from a local path."""
        sections = json.loads(Path(path).read_text(encoding="utf-8"))
        keys = {
            name: base64.b64decode(encoded, validate=True)
            for name, encoded in sections.get("keys", {}).items()
        }
        return cls(
            SecretKeys(**keys), sections.get("databases", {}), sections.get("openpgp")
        )
