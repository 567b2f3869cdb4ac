"""Resolve the de-identification secret when the caller does not provide one."""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import SparkSession

from tallyward.sources.files import join_path, read_text, write_text
from tallyward.sources.workspace import shared_folder

log = logging.getLogger(__name__)

SECRET_ENV_VAR = "TALLYWARD_SECRET"


def resolve_site_secret(spark: SparkSession, key_file: str | None = None) -> str:
    """Return the secret from the key file, the environment or a generated fallback, in that order.

    There is no hard-coded default, since anyone could then recompute the tokens. The fallback is a
    random secret intended only for trial runs: it is stored in the shared folder next to the
    default output, and is deleted along with the checkpoints.
    """
    if key_file:
        if secret := (read_text(spark, key_file) or "").strip():
            return secret
        raise ValueError(f"The key file {key_file} is missing or empty")
    if secret := os.environ.get(SECRET_ENV_VAR):
        return secret
    fallback_path = join_path(
        shared_folder(spark), "tallyward-keys", "deidentification.key"
    )
    log.warning(
        "No key file and no %s: using the trial secret in %s",
        SECRET_ENV_VAR,
        fallback_path,
    )
    if not (secret := read_text(spark, fallback_path)):
        secret = secrets.token_hex(32)
        write_text(spark, fallback_path, secret, private=True)
    return secret
