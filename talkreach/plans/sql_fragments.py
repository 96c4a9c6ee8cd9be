"""Shared pieces of the DuckDB reference SQL that the tests run against the
pipelines. Each reference query states the report's rules directly in SQL,
independently of the Spark code, over the input tables registered as views.
"""

# Current rows: the latest version of each registration.
CURRENT = """cur AS (
  SELECT * FROM registrations
  QUALIFY row_number() OVER (PARTITION BY registration_id ORDER BY modified_at DESC NULLS LAST) = 1
)"""

# Date of an ISO date or zone-less date-time text, else null.
ISO_DATE = """(CASE
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    THEN CAST(try_strptime({c}, '%Y-%m-%dT%H:%M:%S') AS DATE)
END)"""

# Trim white space (Unicode spaces too) at both ends; empty becomes null.
TRIM_BLANK = (
    "nullif(regexp_replace({c}, '^[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+$', '', 'g'), '')"
)

# Calendar date (UTC) of a timestamp with time zone.
UTC_DATE = "CAST(timezone('UTC', {c}) AS DATE)"

# Title case, words split at spaces, hyphens and periods.
TITLE_CASE = (
    "array_to_string(list_transform(string_split(lower({c}), ''), lambda ch, i: CASE WHEN i = 1 "
    "OR string_split(lower({c}), '')[i - 1] IN (' ', '-', '.') THEN upper(ch) ELSE ch END), '')"
)


def iso_date(c: str) -> str:
    return ISO_DATE.format(c=c)


def trim_blank(c: str) -> str:
    return TRIM_BLANK.format(c=c)


def utc_date(c: str) -> str:
    return UTC_DATE.format(c=c)


def title_case(c: str) -> str:
    return TITLE_CASE.format(c=c)


CLEAN = f"""clean AS (
  SELECT registration_id, event_name AS event, {iso_date('event_start_date')} AS event_date,
    CASE WHEN number_of_guests < 1 THEN 1 ELSE number_of_guests END AS participants,
    {trim_blank('address_line1')} AS street, {trim_blank('address_city')} AS city,
    {trim_blank('address_state')} AS state, {trim_blank('address_zip')} AS zip,
    {trim_blank('address_country')} AS country
  FROM cur
)"""

DOMESTIC = """dom AS (
  SELECT *, substr(address_zip, 1, 5) AS zip5, {iso} AS event_date
  FROM cur
  WHERE address_country = 'United States' AND (address_city IS NOT NULL OR address_zip IS NOT NULL)
)""".format(iso=iso_date("event_start_date"))

HOUSEHOLDS = """hh AS (
  SELECT DISTINCT address_line1, address_city, address_state, zip5, address_country FROM dom
)"""

HH_KEY = "address_line1, address_city, address_state, zip5, address_country"

# Decimals printed without trailing zeros.
PLAIN_DECIMAL = "regexp_replace(regexp_replace(CAST({c} AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"


def plain_decimal(c: str) -> str:
    return PLAIN_DECIMAL.format(c=c)
