WITH named AS (
    SELECT file_key, body,
           regexp_extract(file_key, '([^/]+)-(\d{8}-\d{6})(?:\.json)?$', ['id', 'stamp']) AS name,
           timezone('UTC', try_strptime(name['stamp'], '%Y%m%d-%H%M%S')) AS fetched_at,
           json_transform(if(outcome = 'readable', body, NULL), '[{
               "itemID": "VARCHAR", "receiptNumber": "VARCHAR", "status": "VARCHAR",
               "supplierParty": {"name": "VARCHAR"}, "buyerParty": {"name": "VARCHAR", "partyDUNS": "VARCHAR"},
               "submittedDatetime": "VARCHAR", "lastSubmittedDatetime": "VARCHAR", "lastActionDatetime": "VARCHAR",
               "approvedDatetime": "VARCHAR", "serviceDateFrom": "VARCHAR", "serviceDateTo": "VARCHAR",
               "totalAmount": "VARCHAR", "currencyCode": "VARCHAR", "invoicedStatus": "VARCHAR",
               "invoiceNumber": "VARCHAR", "submissionSource": "VARCHAR", "receiptType": "VARCHAR",
               "afe": {"number": "VARCHAR"}, "costCenter": {"number": "VARCHAR"}, "major": {"code": "VARCHAR"},
               "minor": {"code": "VARCHAR"}, "glCoding": "VARCHAR", "links": [{"href": "VARCHAR"}],
               "actions": [{"action": "VARCHAR", "actionSequence": "INTEGER", "actionDatetime": "VARCHAR",
                            "actionByUserFullName": "VARCHAR", "actionByUserEmailAddress": "VARCHAR"}]
           }]') AS elements
    FROM ${receipt_file_outcomes}
), items AS (
    SELECT file_key, (generate_subscripts(elements, 1) - 1)::INT AS item_pos,
           if(fetched_at IS NULL, NULL, name.id) AS supplier_duns, fetched_at, unnest(elements) AS receipt
    FROM named
)
SELECT *, rank() OVER (ORDER BY fetched_at NULLS FIRST, file_key, item_pos) AS arrival
FROM ${flattened_receipts items}
