SELECT *, trim(regexp_replace(lower(nfc_normalize(search_text)), '[\s\v\x{85}\pZ]+', ' ', 'g'), ' ') AS phrase
FROM {{distinct_storefront}} WHERE event_type = 'search' AND phrase <> ''
