(costo_bajo_hospedaje + costo_bajo_comida + costo_bajo_transporte + costo_bajo_entretenimiento)
