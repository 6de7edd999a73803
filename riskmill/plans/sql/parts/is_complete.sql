age::DOUBLE + prevalent_stroke + prevalent_hyp + diabetes + sys_bp + dia_bp IS NOT NULL
