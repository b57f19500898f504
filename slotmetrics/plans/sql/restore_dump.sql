SELECT *, {{day}} AS day FROM {{backup}}
