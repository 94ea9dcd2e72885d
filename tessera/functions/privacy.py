"""E-mail cleanup, pseudonymous digests and column encryption.

Encryption uses Spark's ``aes_encrypt`` in GCM mode (authenticated), so a
ciphertext decrypts only under its own key; ``try_aes_decrypt`` returns
null for a wrong key. Keys passed here appear as literals in query plans
and logs: pass keys only where plans are not shared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address validation pattern (local part, '@', domain with a 2+ letter top level).
EMAIL_VALID = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def clean_email(email: Column) -> Column:
    """The address inside 'Name <addr>' (or the whole value), trimmed and lower-cased."""
    inner = F.regexp_extract(email, r"(?s)<(.*?)>", 1)
    bracketed = email.rlike(r"(?s)<.*>")
    return F.lower(F.trim(F.when(bracketed, inner).otherwise(email)))


def is_valid_email(address: Column) -> Column:
    return F.coalesce(address.rlike(EMAIL_VALID), F.lit(False))


def pseudonym(value: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of ``salt + value`` (a stable pseudonym, not a password hash)."""
    return F.sha2(F.concat(F.lit(salt), value), 256)


def encrypt(value: Column, key: bytes) -> Column:
    """AES-GCM ciphertext of a text column (null stays null)."""
    return F.aes_encrypt(value.cast("binary"), F.lit(key), F.lit("GCM"))


def decrypt(cipher: Column, key: bytes) -> Column:
    """Plain text of an AES-GCM ciphertext, or null when the key does not fit."""
    return F.try_aes_decrypt(cipher, F.lit(key), F.lit("GCM")).cast("string")


def rekey(cipher: Column, old_key: bytes, new_key: bytes) -> Column:
    """Re-encrypt under ``new_key`` a ciphertext made with ``old_key``."""
    return F.aes_encrypt(F.aes_decrypt(cipher, F.lit(old_key), F.lit("GCM")), F.lit(new_key), F.lit("GCM"))
