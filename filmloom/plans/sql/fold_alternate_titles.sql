WITH cells AS {{page_cells}}
SELECT cells.page_pos, cells.page_key AS title_key, cells.barred AS titles, urls.string AS url
FROM cells LEFT JOIN cells AS urls ON urls.page_pos = cells.page_pos AND urls.page_key = 'url'
-- Keys that hold the film's title in another language or script.
WHERE cells.page_key IN (
    'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn',
    'Japanese', 'Literally', 'Mandarin', 'McCune-Reischauer', 'McCune–Reischauer', 'Original title',
    'Polish', 'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish')
