SELECT search_id, page_offset, position, page_offset + position AS result_offset,
    element ->> '$.listing.id' AS listing_id, element ->> '$.link.href' AS href
FROM results
WHERE page_offset <= 100 AND json_type(element) = 'OBJECT'
