-- Over two texts a.folded and b.folded, by code point: they agree before one place and after it.
len(list_filter(range(greatest(length(a.folded), length(b.folded), 1)), lambda cut:
    left(a.folded, cut) = left(b.folded, cut) AND (
        substr(a.folded, cut + 2) IN (substr(b.folded, cut + 2), substr(b.folded, cut + 1))
        OR substr(a.folded, cut + 1) = substr(b.folded, cut + 2)))) > 0
