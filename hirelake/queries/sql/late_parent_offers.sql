SELECT offer_id, offer_line_id, parent, parent_id, offer_load_ts, parent_load_ts,
       (parent_load_ts::DATE - offer_load_ts::DATE)::INTEGER AS days_late
FROM (SELECT offer_id, offer_line_id, load_ts AS offer_load_ts, unnest(['student', 'company', 'college']) AS parent,
             unnest([student_id, company_id, college_id]) AS parent_id
      FROM clean_offers)
JOIN (SELECT 'student', student_id, min(load_ts) FROM valid_students GROUP BY ALL
      UNION ALL SELECT 'company', company_id, min(load_ts) FROM stage_companies GROUP BY ALL
      UNION ALL SELECT 'college', college_id, min(load_ts) FROM stage_colleges GROUP BY ALL
     ) AS arrivals(parent, parent_id, parent_load_ts) USING (parent, parent_id)
WHERE parent_load_ts > offer_load_ts
