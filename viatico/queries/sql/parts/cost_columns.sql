costo_bajo_hospedaje, costo_promedio_hospedaje, costo_alto_hospedaje,
costo_bajo_comida, costo_promedio_comida, costo_alto_comida,
costo_bajo_transporte, costo_promedio_transporte, costo_alto_transporte,
costo_bajo_entretenimiento, costo_promedio_entretenimiento, costo_alto_entretenimiento
