"""DuckDB reference query for the marketing reject report."""

MARKETING_REJECT_REPORT = """
    WITH documents AS (
        SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
        FROM receiver_responses WHERE destination = 'marketing' AND status = 200),
    latest AS (
        FROM documents
        WHERE json_type(doc) = 'OBJECT' AND (endpoint = 'status' OR json_type(doc, '$.items') = 'ARRAY')
        QUALIFY response_id = max(response_id) OVER (PARTITION BY delivery_id, part_no, endpoint)),
    polls AS (
        SELECT delivery_id, part_no, doc ->> '$.requestStatus' AS request_status
        FROM latest WHERE endpoint = 'status'),
    items AS (
        SELECT delivery_id, part_no, unnest(doc -> '$.items[*]') AS item,
               unnest(range(1, json_array_length(doc, '$.items')::BIGINT + 1))::INT AS item_no
        FROM latest WHERE endpoint = 'results')
    SELECT delivery_id, part_no AS batch_no, item_no, request_status,
           TRY_CAST(item ->> '$.keys.sale_id' AS BIGINT) AS sale_id, item ->> '$.status' AS item_status,
           TRY_CAST(item ->> '$.errorCode' AS INT) AS error_code, item ->> '$.message' AS message
    FROM items JOIN polls USING (delivery_id, part_no)
    WHERE request_status IS DISTINCT FROM 'Pending' AND item_status IS DISTINCT FROM 'OK'
"""
