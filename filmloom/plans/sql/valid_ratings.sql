SELECT *, try(make_timestamp(epoch_s * 1000000)) AS rated_at
FROM {{counted_ratings}}
WHERE epoch_s BETWEEN 1 AND 4102444799
