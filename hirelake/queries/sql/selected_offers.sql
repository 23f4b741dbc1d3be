FROM offer_explorer
WHERE college_tier IN ('Tier-1', 'Tier-2')
  AND industry IN ('Software', 'Banking', 'Other')
  AND offer_status IN ('ACCEPTED', 'JOINED')
