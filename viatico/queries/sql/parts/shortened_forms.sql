list_distinct(list_transform(range(length(folded) + 1), lambda cut: left(folded, cut) || substr(folded, cut + 2)))
