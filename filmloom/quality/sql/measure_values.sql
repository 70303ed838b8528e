-- One row per joined pair and figure that both sources give.
SELECT false_match, unnest(['runtime', 'budget', 'revenue']) AS measure,
       unnest([running_time, budget_wiki, box_office]) AS page,
       unnest([runtime, budget_kaggle, revenue]) AS catalogue
FROM {{joined_pairs}}
