SELECT record_id,
       list_filter(entries, lambda e: e.name = 'sold_on')[-1].value AS sold_on,
       list_filter(entries, lambda e: e.name = 'city')[-1].value AS city,
       list_filter(entries, lambda e: e.name = 'category')[-1].value AS category,
       list_filter(entries, lambda e: e.name = 'units')[-1].value AS units,
       list_filter(entries, lambda e: e.name = 'amount')[-1].value AS amount,
       list_filter(entries, lambda e: e.name = 'cashier')[-1].value AS cashier
FROM fetched_records
