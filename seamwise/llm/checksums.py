"""Checksum and format validators that reject false-positive identifier matches."""

import ipaddress

# Digit sum of 2 * d, indexed by the digit d.
_LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
# Check letters for a Spanish national ID (DNI), indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# Checksum weight of each digit in a US bank routing number.
_ROUTING_WEIGHTS = (3, 7, 1) * 3


def is_card_number(span: str) -> bool:
    """Check that the span has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(span)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(_LUHN_DOUBLES[d] for d in digits[1::2])) % 10 == 0
    )


def is_iban(span: str) -> bool:
    """Check that the span has 15 to 34 alphanumeric characters and passes the ISO 13616 mod-97 check."""
    compact = span.replace(" ", "")
    rotated = compact[4:] + compact[:4]
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
    )


def is_routing_number(span: str) -> bool:
    checksum = sum(
        weight * digit for weight, digit in zip(_ROUTING_WEIGHTS, _extract_digits(span))
    )
    return checksum > 0 and checksum % 10 == 0


def is_spanish_id(span: str) -> bool:
    return span[-1] == _DNI_LETTERS[int(span[:8]) % 23]


def is_social_security_number(span: str) -> bool:
    """Check that the area, group and serial numbers are outside the ranges that are never issued."""
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(span: str) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


def is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(span: str) -> bool:
    """Check for a valid IPv6 address with at least three groups, which excludes source code such as `a::b`."""
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return sum(map(bool, span.split(":"))) >= 3


def _extract_digits(span: str) -> list[int]:
    return [int(char) for char in span if "0" <= char <= "9"]
