"""Plain Python reference implementations that several tests use to validate Spark results."""

import hashlib
import ipaddress
import unicodedata

import regex


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def mask_ip(text: str | None) -> str | None:
    if not text:
        return text
    try:
        address = ipaddress.ip_address(text.replace("%", "?"))
    except ValueError:
        return "0.0.0.0"
    address = getattr(address, "ipv4_mapped", None) or address
    return str(
        ipaddress.ip_network(
            (address, 24 if address.version == 4 else 48), strict=False
        ).network_address
    )


def mask_agent(text: str | None) -> str | None:
    return text and sha256(text)[:16]


def mask_email(text: str | None) -> str | None:
    local_part, separator, domain = (text or "").partition("@")
    return f"{sha256(local_part)[:8]}@{domain}" if separator else mask_agent(text)


def fold_case_and_accents(text: str) -> str:
    return regex.sub(r"\p{M}", "", unicodedata.normalize("NFD", text.lower())).replace(
        "đ", "d"
    )


def words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", fold_case_and_accents(text or ""))


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
