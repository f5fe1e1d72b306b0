-- uses: book_entities
SELECT book_id,
       min(entity_no) FILTER (name = 'CashFlowTransaction') AS cashflow_entity,
       min(entity_no) FILTER (name = 'InvestmentTransaction') AS investment_entity,
       min(entity_no) FILTER (name = 'SmartCashFlowTransaction') AS scheduled_entity,
       min(entity_no) FILTER (name = 'CategoryTag') AS category_entity,
       min(entity_no) FILTER (name = 'UserTag') AS user_tag_entity,
       has_tag_bridge
FROM books LEFT JOIN book_entities USING (book_id)
GROUP BY book_id, has_tag_bridge
