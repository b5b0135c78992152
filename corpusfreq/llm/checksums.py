"""Checksum and check digit validation for keys and account numbers with public formats."""

from __future__ import annotations

import hashlib
import string
import zlib
from functools import reduce

# Encoding alphabets and the Bech32 generator coefficients (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Return whether the last six characters are the Base62-encoded CRC-32 of the rest."""
    return _decode_base_n(token[-6:], BASE62) == zlib.crc32(token[:-6].encode())


def is_base58check(text: str) -> bool:
    """Return whether the last four decoded bytes are a prefix of the payload's double SHA-256."""
    number = _decode_base_n(text, BASE58)
    leading_zeros = bytes(len(text) - len(text.lstrip("1")))
    raw = leading_zeros + number.to_bytes(-(-number.bit_length() // 8), "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(text: str) -> bool:
    prefix, _, payload = text.lower().rpartition("1")
    values = [*(ord(c) >> 5 for c in prefix), 0, *(ord(c) & 31 for c in prefix)]
    remainder = 1
    for value in values + [BECH32.index(c) for c in payload]:
        top_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (top_bits >> bit & 1)
    return remainder == 1


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_iban(account: str) -> bool:
    """Apply the ISO 13616 mod-97 check. Expects ASCII letters and digits without spaces."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )
