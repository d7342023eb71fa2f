SELECT supplier, buyer, sum(matches)::BIGINT AS auto_flipped_count, sum(greatest(matches, 1))::BIGINT AS ticket_count
FROM (
    SELECT supplier, buyer,
           (SELECT count(*)
            FROM ledger_invoices l
            WHERE ${folded l.remit_to_duns} = ${folded t.supplier_duns}
              AND ${folded l.bill_to_duns} = ${folded t.buyer_duns}
              AND list_contains(t.pieces, ${folded l.number})) AS matches
    FROM (SELECT *, string_split(nullif(replace(${folded invoice_number}, ' ', ''), ''), ',') AS pieces FROM tickets) t
)
GROUP BY ALL
