SELECT row_pos, page_pos, imdb_id, kaggle_id, title_wiki, title_kaggle, running_time, runtime,
       budget_wiki, budget_kaggle, box_office, revenue, release_date_wiki, release_date_kaggle,
       language, original_language, production_company, production_companies, video
FROM {{joined_pairs}}
