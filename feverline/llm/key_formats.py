"""Detection of private keys and signed tokens by structural validation."""

from __future__ import annotations

import json

# ASN.1 tags, and the tag bit that marks an element as containing nested elements.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
# OID of PKCS #7 data, the content type of a PKCS #12 keystore.
_KEYSTORE_CONTENT_OID = bytes.fromhex("2a864886f70d010701")
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_MAX_NESTING = 16

# OpenPGP (RFC 9580): the secret key packet type, its versions and its public-key algorithms.
_PGP_SECRET_KEY = 5
_PGP_VERSIONS = (4, 5, 6)
_PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# Block sizes in bytes of the ciphers that can appear in a PEM key's `DEK-Info` header.
_BLOCK_SIZES = {"AES": 16, "ARIA": 16, "CAMELLIA": 16, "SEED": 16, "DES": 8, "IDEA": 8}
_MIN_KEY_BYTES = 48

# Valid signature sizes in bytes for each JSON Web Signature (JWS) algorithm.
_SIGNATURE_SIZES = {
    **{f"HS{bits}": (bits // 8,) for bits in (256, 384, 512)},
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": (64,),
        "ES256K": (64,),
        "ES384": (96,),
        "ES512": (132,),
        "EdDSA": (64, 114),
    },
}


def is_private_key(data: bytes) -> bool:
    """Check whether `data` is exactly a private key or keystore in DER, OpenSSH, OpenPGP or JWK.

    Returns False for public keys, certificates and keys with inconsistent length fields.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _is_openssh_key(data[len(_OPENSSH_MAGIC) :])
        if fields := _parse_json_object(data):
            return "kty" in fields and bool(fields.get("d") or fields.get("k"))
        return _is_der_key(data) or _is_pgp_key(data)
    except ValueError:
        return False


def is_encrypted_key(cipher: str, iv: bytes, data: bytes) -> bool:
    """Check whether the IV and ciphertext lengths of a passphrase-protected key fit its cipher."""
    block_size = _BLOCK_SIZES.get(cipher.partition("-")[0])
    return (
        len(iv) == block_size
        and len(data) >= _MIN_KEY_BYTES
        and len(data) % block_size == 0
    )


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Check whether the header names a signing algorithm and the signature size is valid for it."""
    return len(signature) in _SIGNATURE_SIZES.get(
        str(_parse_json_object(header).get("alg")), ()
    )


def _parse_json_object(data: bytes) -> dict:
    try:
        return json.loads(data) if data.lstrip().startswith(b"{") else {}
    except (ValueError, RecursionError):
        return {}


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Recursively parse DER into (tag, value) pairs, which must span the input exactly."""
    elements, position = [], 0
    while position < len(data):
        tag, length = data[position : position + 2]
        start = position + 2
        if length & 0x80:
            start += length & 0x7F
            length = int.from_bytes(data[position + 2 : start])
        position = start + length
        if position > len(data) or depth > _MAX_NESTING:
            raise ValueError(
                "an element is longer than what holds it, or nested too deeply"
            )
        value = data[start:position]
        elements.append(
            (
                tag,
                _parse_der_elements(value, depth + 1) if tag & _CONSTRUCTED else value,
            )
        )
    return elements


def _is_der_key(data: bytes) -> bool:
    if data[:1] != bytes([_SEQUENCE]):
        return False
    [(_, fields)] = _parse_der_elements(data)
    tags, values = zip(*fields)
    if tags == (_INTEGER,) * 9:
        version, modulus, _, _, p, q = map(int.from_bytes, values[:6])
        return version == 0 and modulus == p * q
    if tags == (_INTEGER,) * 6:
        version, p, q, _, _, private_key = map(int.from_bytes, values)
        return version == 0 and 0 < private_key < q and p % q == 1
    if tags[:2] == (_INTEGER, _OCTETS):
        return values[0] == b"\1" and 20 <= len(values[1]) <= 72
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS):
        is_wrapped = (
            bool(_get_algorithm_oid(values[1]))
            and len(_parse_der_elements(values[2])) == 1
        )
        return values[0] in (b"\0", b"\1") and is_wrapped
    if tags[:2] == (_INTEGER, _SEQUENCE):
        return (
            values[0] == b"\3"
            and _get_algorithm_oid(values[1]) == _KEYSTORE_CONTENT_OID
        )
    return tags == (_SEQUENCE, _OCTETS) and _get_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    )


def _get_algorithm_oid(identifier: list) -> bytes:
    return identifier[0][1] if identifier and identifier[0][0] == _OBJECT_ID else b""


def _is_pgp_key(data: bytes) -> bool:
    """Check whether `data` consists entirely of OpenPGP packets, starting with a secret key."""
    packets, position = [], 0
    while position < len(data):
        packet_type, start, position = _parse_pgp_packet(data, position)
        packets.append((packet_type, data[start:position]))
    (packet_type, key), *_ = packets
    version, _, _, _, _, algorithm = key[:6]
    is_supported = version in _PGP_VERSIONS and algorithm in _PGP_ALGORITHMS
    return packet_type == _PGP_SECRET_KEY and is_supported and position == len(data)


def _parse_pgp_packet(data: bytes, position: int) -> tuple[int, int, int]:
    """Return (type, body start, body end) for the old- or new-format packet at `position`."""
    header, first_octet, second_octet = data[position : position + 3]
    if not header & 0x80:
        raise ValueError("no packet begins here")
    if not header & 0x40:
        start = position + 1 + 2 ** (header & 3)
        return (
            header >> 2 & 0xF,
            start,
            start + int.from_bytes(data[position + 1 : start]),
        )
    if first_octet < 192:
        start, length = position + 2, first_octet
    elif first_octet < 224:
        start = position + 3
        length = (first_octet - 192) * 256 + second_octet + 192
    else:
        start = position + 6
        length = int.from_bytes(data[position + 2 : position + 6])
    return header & 0x3F, start, start + length


def _is_openssh_key(data: bytes) -> bool:
    """Validate the layout: cipher, KDF, KDF options, key count of 1, public key, private section."""
    cipher, rest = _read_ssh_string(data)
    _, rest = _read_ssh_string(_read_ssh_string(rest)[1])
    private, auth_tag = _read_ssh_string(_read_ssh_string(rest[4:])[1])
    is_plaintext = cipher == b"none"
    is_intact = (
        private[:4] == private[4:8] and not auth_tag
        if is_plaintext
        else len(auth_tag) in (0, 16)
    )
    is_block_aligned = len(private) > 8 and len(private) % 8 == 0
    return int.from_bytes(rest[:4]) == 1 and is_block_aligned and is_intact


def _read_ssh_string(data: bytes) -> tuple[bytes, bytes]:
    end = 4 + int.from_bytes(data[:4])
    if end > len(data):
        raise ValueError("a string is longer than what holds it")
    return data[4:end], data[end:]
