'(?:"[^"]*")*(?:[^",\n][^,\n]*)?'
