"""PII masking functions. Null and empty values pass through unchanged."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    conv,
    instr,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_replace,
    repeat,
    replace,
    sha2,
    split_part,
    substr,
    substring,
    substring_index,
    when,
)

from tallyhouse.functions.columns import as_column

INVALID_ADDRESS = "0.0.0.0"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEXTET = "[0-9a-fA-F]{1,4}"
_IPV6_FULL = f"(?:{_HEXTET}:){{6}}(?:{_HEXTET}:{_HEXTET}|{_IPV4})"
_IPV6_COMPRESSED = f"(?:(?:{_HEXTET}:){{0,6}}{_HEXTET})?::(?:(?:{_HEXTET}:){{0,6}}(?:{_HEXTET}|{_IPV4}))?"
_IPV4_MAPPED_PREFIX = "0:0:0:0:0:ffff:"


def mask_ip(address: Column | str) -> Column:
    """Zero the last 8 bits of an IPv4 or IPv4-mapped address and the last 80 bits of an IPv6 address."""
    address = as_column(address)
    num_hextets = regexp_count(address, lit("[^:]+")) + address.contains(".").cast(
        "int"
    )
    is_ipv6 = address.rlike(rf"\A{_IPV6_FULL}\z") | (
        address.rlike(rf"\A{_IPV6_COMPRESSED}\z") & (num_hextets < 8)
    )
    masked = (
        when(address.rlike(rf"\A{_IPV4}\z"), _zero_last_octet(address))
        .when(is_ipv6, _mask_ipv6(_expand_ipv6(address, num_hextets)))
        .otherwise(INVALID_ADDRESS)
    )
    return _mask_unless_empty(address, masked)


def mask_user_agent(agent: Column | str) -> Column:
    """Replace a user agent with a truncated hash that still distinguishes devices."""
    agent = as_column(agent)
    return _mask_unless_empty(agent, _short_hash(agent, 16))


def mask_email(email: Column | str) -> Column:
    """Hash the local part (before the first @) and keep the domain. Hash the entire value if it has no @."""
    email = as_column(email)
    at_position = instr(email, "@")
    with_domain = concat(
        _short_hash(substring_index(email, "@", 1), 8), substr(email, at_position)
    )
    return _mask_unless_empty(
        email, when(at_position > 0, with_domain).otherwise(_short_hash(email, 16))
    )


def mask_name(name: Column | str) -> Column:
    """Mask a name, keeping only its first character."""
    name = as_column(name)
    return _mask_unless_empty(name, concat(substring(name, 1, 1), lit("***")))


def _mask_unless_empty(value: Column, masked: Column) -> Column:
    return when(value != "", masked).otherwise(value)


def _short_hash(value: Column, length: int) -> Column:
    return substring(sha2(value, 256), 1, length)


def _zero_last_octet(ipv4: Column) -> Column:
    return concat(substring_index(ipv4, ".", 3), lit(".0"))


def _expand_ipv6(address: Column, num_hextets: Column) -> Column:
    """Normalize a valid IPv6 address: lowercase it, expand ``::`` and strip leading zeros."""
    expanded = replace(
        lower(address), lit("::"), concat(lit(":"), repeat(lit("0:"), 8 - num_hextets))
    )
    return regexp_replace(btrim(expanded, lit(":")), "(^|:)0+(?=[0-9a-f])", "$1")


def _mask_ipv6(address: Column) -> Column:
    def get_octet(hextet: int, start: int) -> Column:
        return conv(
            substring(
                lpad(split_part(address, lit(":"), lit(hextet)), 4, "0"), start, 2
            ),
            16,
            10,
        )

    # The five masked hextets are always the longest run of zeros, so the compressed form ends in "::".
    network = concat(
        regexp_replace(substring_index(address, ":", 3), "(^|:)0(:0)*$", ""), lit("::")
    )
    return (
        when(~address.startswith(_IPV4_MAPPED_PREFIX), network)
        .when(
            address.contains("."), _zero_last_octet(substring_index(address, ":", -1))
        )
        .otherwise(
            concat_ws(".", get_octet(7, 1), get_octet(7, 3), get_octet(8, 1), lit("0"))
        )
    )
