(costo_promedio_hospedaje + costo_promedio_comida + costo_promedio_transporte + costo_promedio_entretenimiento)
